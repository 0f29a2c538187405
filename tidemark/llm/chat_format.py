"""Format conversations for training, with a loss mask, and read them back.

Every turn is written between control marks. A text may itself hold such marks,
say a user who quotes another chat format; those are guarded, so that a tokenizer
can't take them for marks, and the guard is undone exactly when reading back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.chat_template import Piece, compile_template
from tidemark.llm.rows import map_rows

START, SPLIT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings with a meaning to common chat tokenizers.
CONTROL = (START, SPLIT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

TEMPLATE = (
    "{%- for message in messages -%}"
    + START + "{{ message.role | guard }}" + SPLIT
    + "{%- if message.role == 'assistant' -%}"
    + "{% generation %}{{ message.text | guard }}{% endgeneration %}"
    + "{%- else -%}{{ message.text | guard }}{%- endif -%}"
    + END + "{{ '\\n' }}"
    + "{%- endfor -%}"
)

# A control string with any number of backslashes after its first character.
_MARKED = re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROL))


def guard(text: str | None) -> str:
    """Put one more backslash after the first character of each control string."""
    return _MARKED.sub(lambda m: m[0][0] + "\\" + m[0][1:], text or "")


def unguard(text: str) -> str:
    """Undo ``guard``."""
    return _MARKED.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


def read_turns(pieces: Iterable[Piece]) -> Iterator[tuple[str, str, str]]:
    """Role, text and masked text of each turn, from formatted pieces; holds one turn at a time."""
    open_text, masked = "", []
    for text, generated in pieces:
        open_text += text
        if generated:
            masked.append(text)
        while END in open_text:
            turn, open_text = open_text.split(END, 1)
            role, _, body = turn.partition(START)[2].partition(SPLIT)
            yield unguard(role), unguard(body), unguard("".join(masked))
            masked = []


def format_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render each conversation: one row per piece of its formatted text, in order.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Returns ``conv_id``, ``piece`` (from 0), ``text`` and ``loss`` (whether a model
    is trained on that piece); the texts of a conversation, joined in order, are its
    training text. Rows come by turn; equal turns by role, then text, and repeated
    rows stay repeated. A null role or text counts as empty, null turns come first,
    and rows without a ``conv_id`` form one conversation. No rows give no rows.

    Turns are sorted by Spark and rendered as they stream past, so a conversation of
    any length needs the memory of its longest turn.
    """

    def pieces(turns: Iterator[tuple]) -> Iterator[tuple]:
        render = compile_template(template, {"guard": guard})
        for conv_id, rows in groupby(turns, key=lambda r: r[0]):
            messages = ({"role": role, "text": text} for _, role, text in rows)
            for i, (text, generated) in enumerate(render({"messages": messages})):
                yield conv_id, i, text, generated

    turns = conversations.select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return map_rows(turns.select("conv_id", "role", "text"), pieces, "conv_id long, piece long, text string, loss boolean")


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest them, one row per conversation.

    Takes the direct result of ``format_conversations``, whose partitions hold whole
    conversations in order. ``turns_sha256`` covers role and text of each turn, each
    followed by a line feed; ``loss_sha256`` the text under the loss mask, unguarded.
    """

    def digests(pieces: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, rows in groupby(pieces, key=lambda r: r[0]):
            size = n_turns = loss_chars = 0

            def counted(rows=rows) -> Iterator[Piece]:
                nonlocal size
                for _, _, text, loss in rows:
                    size += len(text)
                    yield text, loss

            turns, masked = hashlib.sha256(), hashlib.sha256()
            for role, text, learned in read_turns(counted()):
                n_turns += 1
                loss_chars += len(learned)
                turns.update(f"{role}\n{text}\n".encode())
                masked.update(learned.encode())
            yield conv_id, n_turns, turns.hexdigest(), loss_chars, masked.hexdigest(), size

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_rows(formatted, digests, schema)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations with the default template and digest what reads back."""
    return digest_formatted(format_conversations(conversations))
