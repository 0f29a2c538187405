"""Reports over the committed layers: ledger, summary, staged rows, history.

All are grouped aggregates with map-side partial aggregation; the only
single-partition steps run over already-aggregated rows (one per snapshot,
product, fund or institution), never over movements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark import spec
from tidemark.functions.cleaning import value_digest

ENTRADA, SALIDA = "ENTRADA", "SALIDA"
NO_INSTITUTION = "Sin entidad"


def round_half_away(c: F.Column, scale: int = 0) -> F.Column:
    """Round half away from zero (Spark's ``round`` on decimals does exactly this)."""
    return F.round(c, scale)


def ratio_tenths(num: F.Column, den: F.Column) -> F.Column:
    """num / den rounded half away from zero to one decimal, exactly, for num >= 0 and den > 0.

    Integer arithmetic on tenths, floor((20 num + den) / (2 den)), avoids
    rounding an already rounded quotient.
    """
    a = num.cast("long") * 20 + den.cast("long")
    b = den.cast("long") * 2
    tenths = (a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")
    return (tenths / 10).cast("decimal(20,1)")


def _directional_total(direction: str, rounded: bool) -> F.Column:
    s = F.sum(F.when(F.col("direction") == direction, F.col("amount")))
    return round_half_away(s).cast("long") if rounded else s.cast("decimal(28,2)")


def snapshots(ledger: DataFrame) -> DataFrame:
    return ledger.select("snapshot_id", "file_name", "n_rows").orderBy("snapshot_id")


def changes(summary: DataFrame) -> DataFrame:
    return summary.select("snapshot_id", "n_rows", *spec.SUMMARY_COUNTS).orderBy("snapshot_id")


QUALITY_ORDER = spec.QUALITY_COUNTS


def quality(staged: DataFrame, ids: list[int]) -> DataFrame:
    """Row count and the count of each quality flag for every snapshot of ``ids``, empty ones included."""
    counted = staged.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(f)).alias(f) for f in QUALITY_ORDER]
    )
    return with_all_ids(counted, ids).orderBy("snapshot_id")


def with_all_ids(counted: DataFrame, ids: list[int]) -> DataFrame:
    """Counts per snapshot, with a row of zeros for each snapshot that has no rows."""
    every = counted.sparkSession.createDataFrame([(int(i),) for i in ids], "snapshot_id int")
    return every.join(counted, "snapshot_id", "left").select(
        "snapshot_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counted.columns if c != "snapshot_id"]
    )


def sign_by_direction(current: DataFrame) -> DataFrame:
    return (
        current.groupBy("direction")
        .agg(
            F.count_if(F.col("amount") < 0).cast("long").alias("negatives"),
            F.count_if(F.col("amount") > 0).cast("long").alias("positives"),
            F.count_if(F.col("amount") == 0).cast("long").alias("zeros"),
        )
        .orderBy(F.col("direction").asc_nulls_last())
    )


def by_product(current: DataFrame) -> DataFrame:
    return (
        current.groupBy("product")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_movements"),
            _directional_total(ENTRADA, True).alias("total_in"),
            _directional_total(SALIDA, True).alias("total_out"),
            F.count_if(F.col("amount").isNull()).cast("long").alias("n_null_amount"),
        )
        .orderBy(F.col("n_movements").desc(), F.col("product").asc_nulls_last())
    )


def by_fund(current: DataFrame) -> DataFrame:
    return (
        current.groupBy("fund")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_movements"),
            _directional_total(ENTRADA, True).alias("total_in"),
            _directional_total(SALIDA, True).alias("total_out"),
        )
        .orderBy(F.col("n_movements").desc(), F.col("fund").asc_nulls_last())
    )


def concentration(current: DataFrame) -> DataFrame:
    """Count and share per institution; the NULL group is labelled, not merged.

    The grand total is one number, fetched as a scalar, so the share needs no
    window over all groups.
    """
    groups = current.groupBy("institution").agg(F.count(F.lit(1)).cast("long").alias("n"))
    total = current.agg(F.count(F.lit(1))).first()[0]
    pct = ratio_tenths(F.col("n") * 100, F.lit(max(int(total), 1)))
    return groups.select(
        F.coalesce(F.col("institution"), F.lit(NO_INSTITUTION)).alias("institution"),
        "n",
        pct.cast("decimal(4,1)").alias("pct"),
        F.col("institution").isNull().alias("_null"),
    ).orderBy(F.col("n").desc(), F.col("institution").asc(), F.col("_null").asc()).drop("_null")


def recent_dates(current: DataFrame, k: int = 10) -> DataFrame:
    """Counts for the ``k`` latest dates that have data (a top-k, not a calendar window)."""
    return (
        current.groupBy("txn_date")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
        .orderBy(F.col("txn_date").desc_nulls_last())
        .limit(k)
    )


def by_month(current: DataFrame) -> DataFrame:
    return (
        current.groupBy(F.trunc("txn_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_movements"),
            _directional_total(ENTRADA, True).alias("total_in"),
            _directional_total(SALIDA, True).alias("total_out"),
        )
        .orderBy(F.col("month").asc_nulls_last())
    )


def product_as_of(state: DataFrame, k: int) -> DataFrame:
    return by_product(state).select(F.lit(k).cast("int").alias("as_of"), "*")


def coherence(current: DataFrame, rules: DataFrame) -> DataFrame:
    """Current movements whose description contradicts their direction, per rule.

    Rules are a small caller-supplied table; movements are counted per
    (direction, lower-cased description) first, so the join is between two
    aggregates and never fans movements out.
    """
    per_desc = (
        current.where(F.col("direction").isNotNull() & F.col("description").isNotNull())
        .groupBy("direction", F.lower("description").alias("_d"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    r = rules.select("rule_id", "direction", "description", F.lower("description").alias("_d"))
    j = r.join(per_desc, ["direction", "_d"], "left")
    return j.select(
        F.col("rule_id").cast("long"), "direction", "description", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    ).orderBy("rule_id")


def late_arrivals(hist: DataFrame, staged: DataFrame, ids: list[int]) -> DataFrame:
    """New movements per snapshot dated on or before what the previous snapshot covered."""
    spark = hist.sparkSession
    prev_of = spark.createDataFrame(
        [(int(b), int(a)) for a, b in zip(ids, ids[1:])], "snapshot_id int, prev_id int"
    )
    prev_max = staged.groupBy(F.col("snapshot_id").alias("prev_id")).agg(F.max("txn_date").alias("prev_max_date"))
    new = hist.where(F.col("open_reason").isin(spec.NEW, spec.NEW_AMBIGUOUS)).select(
        F.col("valid_from").alias("snapshot_id"), "txn_date"
    )
    base = prev_of.join(prev_max, "prev_id", "left")
    per = (
        new.join(F.broadcast(base), "snapshot_id", "inner")
        .groupBy("snapshot_id")
        .agg(
            F.count(F.lit(1)).alias("n_new"),
            F.count_if(F.col("txn_date") <= F.col("prev_max_date")).alias("n_late"),
            F.count_if(F.col("txn_date").isNull()).alias("n_no_date"),
        )
    )
    return (
        base.join(per, "snapshot_id", "left")
        .select(
            F.col("snapshot_id").cast("int"),
            F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"),
            "prev_max_date",
            F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late"),
            F.coalesce("n_no_date", F.lit(0)).cast("long").alias("n_no_date"),
        )
        .orderBy("snapshot_id")
    )


def ambiguity_hotspots(hist: DataFrame) -> DataFrame:
    opened = hist.where(F.col("open_reason") == spec.NEW_AMBIGUOUS).select(
        "customer_id", F.col("valid_from").alias("at"), F.lit(1).alias("_na"), F.lit(0).alias("_da")
    )
    closed = hist.where(F.col("close_reason") == spec.DELETED_AMBIGUOUS).select(
        "customer_id", F.col("valid_to").alias("at"), F.lit(0).alias("_na"), F.lit(1).alias("_da")
    )
    return (
        opened.unionByName(closed)
        .groupBy("customer_id")
        .agg(
            F.sum("_na").cast("long").alias("new_ambiguous"),
            F.sum("_da").cast("long").alias("deleted_ambiguous"),
            F.count_distinct("at").cast("long").alias("n_snapshots"),
        )
        .orderBy(F.col("new_ambiguous").desc(), F.col("customer_id").asc_nulls_last())
    )


def correction_audit(hist: DataFrame) -> DataFrame:
    """Each inferred correction with amount and description before and after."""
    after = hist.where(F.col("open_reason") == spec.CORRECTED).select(
        "entity_id", "version", "customer_id", F.col("valid_from").alias("snapshot_id"),
        F.col("amount").alias("amount_after"), F.col("description").alias("description_after"),
    )
    before = hist.where(F.col("close_reason") == spec.CORRECTED).select(
        "entity_id", (F.col("version") + 1).alias("version"),
        F.col("amount").alias("amount_before"), F.col("description").alias("description_before"),
    )
    j = after.join(before, ["entity_id", "version"], "left")
    return j.select(
        F.col("snapshot_id").cast("int"),
        "entity_id",
        F.col("version").cast("int"),
        "customer_id",
        "amount_before",
        "amount_after",
        (F.col("amount_after") - F.col("amount_before")).cast("decimal(19,2)").alias("amount_delta"),
        "description_before",
        "description_after",
    )


def customer_history(hist: DataFrame, customer: str | None) -> DataFrame:
    cols = [c for c in spec.HISTORY_COLUMNS if c not in spec.DIGESTS]
    if customer is None:
        return hist.where(F.lit(False)).select(*cols)
    return hist.where(F.col("customer_id") == F.lit(customer)).select(*cols)


def state_changes_between(hist: DataFrame, a: int, b: int) -> DataFrame:
    from tidemark.operators.history import valid_at

    sa = hist.where(valid_at(hist, a)).select(
        "entity_id", F.col("version").alias("version_before"),
        F.col("amount").alias("amount_before"), F.col("description").alias("description_before"),
    )
    sb = hist.where(valid_at(hist, b)).select(
        "entity_id", F.col("version").alias("version_after"),
        F.col("amount").alias("amount_after"), F.col("description").alias("description_after"),
    )
    j = sa.join(sb, "entity_id", "full")
    change = (
        F.when(F.col("version_before").isNull(), F.lit("ADDED"))
        .when(F.col("version_after").isNull(), F.lit("REMOVED"))
        .otherwise(F.lit("MODIFIED"))
    )
    return j.where(~F.col("version_before").eqNullSafe(F.col("version_after"))).select(
        "entity_id", change.alias("change"), "version_before", "version_after",
        "amount_before", "amount_after", "description_before", "description_after",
    )


def entity_version_counts(hist: DataFrame) -> DataFrame:
    """Per entity: versions, first appearance, last closure and current flag.

    One aggregate per entity; ``max_by``/``min_by`` pick the fields of the last
    and first versions without a window.
    """
    return hist.groupBy("entity_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_versions"),
        F.min_by("valid_from", "version").cast("int").alias("first_snapshot"),
        F.min_by("open_reason", "version").alias("open_reason"),
        F.max_by("valid_to", "version").cast("int").alias("closed_at"),
        F.max_by("close_reason", "version").alias("close_reason"),
        F.max_by("is_current", "version").alias("is_current"),
        F.max_by("customer_id", "version").alias("customer_id"),
    )


def change_feed(hist: DataFrame) -> DataFrame:
    opens = hist.select(
        F.col("valid_from").alias("snapshot_id"), F.lit("OPEN").alias("event"), "entity_id", "version",
        F.col("open_reason").alias("reason"), *spec.PAYLOAD,
    )
    closes = hist.where(F.col("valid_to").isNotNull()).select(
        F.col("valid_to").alias("snapshot_id"), F.lit("CLOSE").alias("event"), "entity_id", "version",
        F.col("close_reason").alias("reason"), *spec.PAYLOAD,
    )
    return opens.unionByName(closes).withColumn("snapshot_id", F.col("snapshot_id").cast("int"))


def top_corrected_customers(hist: DataFrame, k: int = 10) -> DataFrame:
    per = (
        hist.where(F.col("open_reason") == spec.CORRECTED)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).cast("long").alias("n_corrections"))
    )
    top = per.orderBy(F.col("n_corrections").desc(), F.col("customer_id").asc_nulls_last()).limit(k)
    # Rank the k kept rows only.
    w = Window.orderBy(F.col("n_corrections").desc(), F.col("customer_id").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "n_corrections")


def quality_trend(staged: DataFrame, ids: list[int]) -> DataFrame:
    """Rate of each quality flag per snapshot and its change from the one before; an empty snapshot has no rate."""
    counted = staged.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f)).alias(f) for f in spec.FLAGS]
    )
    q = with_all_ids(counted, ids)
    long = q.select(
        "snapshot_id",
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("n")) for f in spec.FLAGS])
        ).alias("_f"),
    ).select("snapshot_id", "_rows", "_f.flag", "_f.n")
    rate = F.when(F.col("_rows") > 0, F.col("n") / F.col("_rows"))
    w = Window.partitionBy("flag").orderBy("snapshot_id")
    return (
        long.withColumn("rate", rate.cast("double"))
        .withColumn("prev_rate", F.lag("rate").over(w))
        .select(
            F.col("snapshot_id").cast("int"),
            "flag",
            F.col("n").cast("long"),
            "rate",
            "prev_rate",
            (F.col("rate") - F.col("prev_rate")).alias("delta"),
        )
    )


def deleted_movements(hist: DataFrame, n: int) -> DataFrame:
    return hist.where(
        (F.col("valid_to") == F.lit(n)) & F.col("close_reason").isin(spec.DELETED, spec.DELETED_AMBIGUOUS)
    ).select("entity_id", "version", *spec.PAYLOAD, "valid_from", "close_reason")


def returned_movements(hist: DataFrame, ids: list[int]) -> DataFrame:
    """New entities whose content equals a movement deleted at or before their snapshot.

    Deleted versions are reduced to the earliest deletion per content digest,
    so the join is one row per content on that side, however many copies of a
    movement were deleted.
    """
    new = hist.where(F.col("open_reason").isin(spec.NEW, spec.NEW_AMBIGUOUS)).select(
        F.col("valid_from").alias("snapshot_id"), "entity_id", "content_hash"
    )
    gone = (
        hist.where(F.col("close_reason").isin(spec.DELETED, spec.DELETED_AMBIGUOUS))
        .groupBy("content_hash")
        .agg(F.min("valid_to").alias("first_gone"))
    )
    j = new.join(gone, "content_hash", "left")
    # A new entity opened at n cannot itself have been deleted at or before n,
    # so any such deletion belongs to another entity.
    returned = F.col("first_gone").isNotNull() & (F.col("first_gone") <= F.col("snapshot_id"))
    per = j.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("n_new"), F.count_if(returned).alias("n_returned")
    )
    base = hist.sparkSession.createDataFrame([(int(i),) for i in ids], "snapshot_id int")
    return base.join(per, "snapshot_id", "left").select(
        "snapshot_id",
        F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"),
        F.coalesce("n_returned", F.lit(0)).cast("long").alias("n_returned"),
    ).orderBy("snapshot_id")


def customer_flows_by_snapshot(hist: DataFrame, ids: list[int]) -> DataFrame:
    """Per loaded snapshot and customer: movements standing then and exact totals.

    A version adds to its customer's totals where it opens and takes off where it closes.
    Those changes are summed per customer and snapshot first, so running totals have one
    row for each, however many versions there are.
    """
    amount, inward, outward = F.col("amount"), F.col("direction") == ENTRADA, F.col("direction") == SALIDA
    parts = {
        "n_movements": F.lit(1), "n_null_amount": amount.isNull().cast("int"),
        "_n_in": (inward & amount.isNotNull()).cast("int"), "_n_out": (outward & amount.isNotNull()).cast("int"),
        "total_in": F.when(inward, amount), "total_out": F.when(outward, amount),
    }
    opens = hist.select(F.col("valid_from").alias("snapshot_id"), "customer_id", *[v.alias(k) for k, v in parts.items()])
    closes = hist.where(F.col("valid_to").isNotNull()).select(
        F.col("valid_to").alias("snapshot_id"), "customer_id", *[(-v).alias(k) for k, v in parts.items()]
    )
    changes = opens.unionByName(closes).groupBy("customer_id", "snapshot_id").agg(*[F.sum(c).alias(c) for c in parts])
    every = F.explode(F.array(*[F.lit(int(i)) for i in ids]) if ids else F.array().cast("array<int>"))
    standing = changes.select("customer_id").distinct().select("customer_id", every.alias("snapshot_id"))
    blank = standing.select("*", *[F.lit(0).cast(changes.schema[c].dataType).alias(c) for c in parts])
    rows = changes.unionByName(blank).groupBy("customer_id", "snapshot_id").agg(*[F.sum(c).alias(c) for c in parts])
    so_far = Window.partitionBy("customer_id").orderBy("snapshot_id")
    rows = rows.select("snapshot_id", "customer_id", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in parts])
    return rows.where("n_movements > 0").select(
        F.col("snapshot_id").cast("int"), "customer_id", F.col("n_movements").cast("long"),
        F.when(F.col("_n_in") > 0, F.col("total_in")).cast("decimal(28,2)").alias("total_in"),
        F.when(F.col("_n_out") > 0, F.col("total_out")).cast("decimal(28,2)").alias("total_out"),
        F.col("n_null_amount").cast("long"),
    )


def outcome_by_product(staged: DataFrame, hist: DataFrame) -> DataFrame:
    """Each snapshot's change counts broken down by product.

    Openings and closings give every outcome but UNCHANGED, which is what remains of the
    staged rows. So three grouped counts do, and no row is joined.
    """
    opened = hist.groupBy(F.col("valid_from").alias("snapshot_id"), "product", F.col("open_reason").alias("outcome")).count()
    gone = hist.where(F.col("close_reason").isin(spec.DELETED, spec.DELETED_AMBIGUOUS))
    gone = gone.groupBy(F.col("valid_to").alias("snapshot_id"), "product", F.col("close_reason").alias("outcome")).count()
    arrived = staged.groupBy("snapshot_id", "product").count().withColumn("outcome", F.lit("ARRIVED"))
    counts = {o: F.coalesce(F.sum(F.when(F.col("outcome") == o, F.col("count"))), F.lit(0)) for o in [*spec.OUTCOMES[1:], "ARRIVED"]}
    counts[spec.UNCHANGED] = counts["ARRIVED"] - counts[spec.CORRECTED] - counts[spec.NEW] - counts[spec.NEW_AMBIGUOUS]
    return opened.unionByName(gone).unionByName(arrived).groupBy("snapshot_id", "product").agg(
        *[counts[o].cast("long").alias(name) for o, name in zip(spec.OUTCOMES, spec.SUMMARY_COUNTS)]
    )


def product_outcome_trend(staged: DataFrame, hist: DataFrame, ids: list[int]) -> DataFrame:
    """Per product, the share of open versions that each snapshot corrects or deletes, and how it changes.

    The versions open before a snapshot are those it leaves unchanged, corrects or deletes.
    """
    position = F.array_position(F.array(*[F.lit(int(i)) for i in ids]), F.col("snapshot_id")) if ids else F.lit(0)
    before = F.col("unchanged") + F.col("corrected") + F.col("deleted") + F.col("deleted_ambiguous")
    rates = outcome_by_product(staged, hist).select(
        "snapshot_id", "product", before.alias("n_before"), F.col("corrected").alias("n_corrected"),
        (F.col("deleted") + F.col("deleted_ambiguous")).alias("n_deleted"), position.alias("_nth"),
    )
    for kind in ("correction", "deletion"):
        count = F.col("n_corrected" if kind == "correction" else "n_deleted")
        rates = rates.withColumn(f"{kind}_rate", F.when(F.col("n_before") > 0, count / F.col("n_before")))
    # One row per product and snapshot.
    earlier = Window.partitionBy("product").orderBy("_nth")
    follows = F.lag("_nth").over(earlier) == F.col("_nth") - 1
    change = lambda rate: F.when(follows, F.col(rate) - F.lag(rate).over(earlier))
    return rates.select(
        "snapshot_id", "product", "n_before", "n_corrected", "n_deleted", "correction_rate", "deletion_rate",
        change("correction_rate").alias("correction_change"), change("deletion_rate").alias("deletion_change"),
    )


def entity_lifespans(hist: DataFrame, ids: list[int]) -> DataFrame:
    """Per product and fund, for how many loaded snapshots deleted entities had been open."""
    nth = lambda c: F.array_position(F.array(*[F.lit(int(i)) for i in ids]), F.col(c)) if ids else F.lit(0).cast("long")
    entities = hist.groupBy("entity_id", "product", "fund").agg(
        F.min("valid_from").alias("first"),
        F.max(F.when(F.col("close_reason").isin(spec.DELETED, spec.DELETED_AMBIGUOUS), F.col("valid_to"))).alias("end"),
    )
    spans = entities.select("product", "fund", F.when(F.col("end").isNotNull(), nth("end") - nth("first")).alias("span"))
    return spans.groupBy("product", "fund").agg(
        F.count(F.lit(1)).alias("n_entities"), F.count("span").alias("n_deleted"), F.min("span").alias("min_snapshots"),
        F.avg("span").alias("mean_snapshots"), F.median("span").alias("median_snapshots"), F.max("span").alias("max_snapshots"),
    )


def corrections_by_field(hist: DataFrame) -> DataFrame:
    """Per snapshot, what the inferred corrections changed: amount only, description only, or both.

    Each corrected version is compared with the version it replaced (same
    entity, version - 1); NULL counts as equal to NULL. A join on the unique
    (entity, version) pair, then one grouped count.
    """
    after = hist.where(F.col("open_reason") == spec.CORRECTED).select(
        "entity_id", "version", F.col("valid_from").alias("snapshot_id"),
        F.col("amount").alias("_a1"), F.col("description").alias("_d1"),
    )
    before = hist.where(F.col("close_reason") == spec.CORRECTED).select(
        "entity_id", (F.col("version") + 1).alias("version"), F.col("amount").alias("_a0"), F.col("description").alias("_d0")
    )
    j = after.join(before, ["entity_id", "version"], "inner")
    amount_changed = ~F.col("_a1").eqNullSafe(F.col("_a0"))
    description_changed = ~F.col("_d1").eqNullSafe(F.col("_d0"))
    return j.groupBy(F.col("snapshot_id").cast("int").alias("snapshot_id")).agg(
        F.count(F.lit(1)).cast("long").alias("corrections"),
        F.count_if(amount_changed & ~description_changed).cast("long").alias("amount_only"),
        F.count_if(description_changed & ~amount_changed).cast("long").alias("description_only"),
        F.count_if(amount_changed & description_changed).cast("long").alias("both"),
    )


def date_revisions(hist: DataFrame) -> DataFrame:
    """Per business date, its movements and totals when first reported and now.

    Versions are first summed per date and snapshot, so each date has few rows to compare.
    """
    money = "decimal(28,2)"
    total = lambda direction, kept=F.lit(True): F.sum(F.when((F.col("direction") == direction) & kept, F.col("amount"))).cast(money)
    current = F.col("is_current")
    steps = hist.groupBy("txn_date", "valid_from").agg(
        F.max("valid_to").alias("closed"), F.count(F.lit(1)).alias("n"), total(ENTRADA).alias("t_in"), total(SALIDA).alias("t_out"),
        F.count_if(current).alias("n_now"), total(ENTRADA, current).alias("in_now"), total(SALIDA, current).alias("out_now"),
    )
    first = F.min(F.struct("valid_from", "n", "t_in", "t_out"))
    return steps.groupBy("txn_date").agg(
        first.alias("first"), F.greatest(F.max("valid_from"), F.max("closed")).alias("last_change"),
        *[F.sum(c).alias(c) for c in ("n_now", "in_now", "out_now")],
    ).select(
        "txn_date", F.col("first.valid_from").alias("first_snapshot"), "last_change", F.col("first.n").alias("n_first"),
        F.col("first.t_in").alias("in_first"), F.col("first.t_out").alias("out_first"),
        "n_now", F.col("in_now").cast(money), F.col("out_now").cast(money),
    )


def suspected_key_edits(hist: DataFrame) -> DataFrame:
    """Deletions and new movements of one snapshot that differ in a single key field and have no other match."""
    gone = hist.where(F.col("close_reason").isin(spec.DELETED, spec.DELETED_AMBIGUOUS)).withColumn("snapshot_id", F.col("valid_to"))
    come = hist.where(F.col("open_reason").isin(spec.NEW, spec.NEW_AMBIGUOUS)).withColumn("snapshot_id", F.col("valid_from"))
    sides = gone.withColumn("gone", F.lit(True)).unionByName(come.withColumn("gone", F.lit(False)))
    # Each movement once per key field, with a 128-bit digest of the fields to agree on, so that groups are narrow and need no sorting.
    edits = []
    for field in spec.KEY_FIELDS:
        a, b = value_digest([c for c in spec.PAYLOAD if c != field])
        edits.append(F.struct(F.lit(field).alias("field"), a.alias("others_a"), b.alias("others_b")))
    rows = sides.select("snapshot_id", "entity_id", "gone", F.explode(F.array(*edits)).alias("edit")).select("snapshot_id", "entity_id", "gone", "edit.*")
    pairs = (
        rows.groupBy("snapshot_id", "field", "others_a", "others_b")
        .agg(
            F.count_if("gone").alias("n_gone"), F.count(F.lit(1)).alias("n"),
            F.max(F.when(F.col("gone"), F.col("entity_id"))).alias("old_entity"), F.max(F.when(~F.col("gone"), F.col("entity_id"))).alias("new_entity"),
        )
        .where("n_gone = 1 and n = 2")
    )
    before, after = (
        side.select("snapshot_id", F.col("entity_id").alias(entity), F.struct(*[F.col(c).cast("string").alias(c) for c in spec.KEY_FIELDS]).alias(name))
        for side, entity, name in ((gone, "old_entity", "before"), (come, "new_entity", "after"))
    )
    value = lambda side: F.coalesce(*[F.when(F.col("field") == c, F.col(f"{side}.{c}")) for c in spec.KEY_FIELDS])
    return pairs.join(before, ["snapshot_id", "old_entity"]).join(after, ["snapshot_id", "new_entity"]).select(
        "snapshot_id", "field", "old_entity", "new_entity", value("before").alias("value_before"), value("after").alias("value_after")
    )
