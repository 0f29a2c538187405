-- Keyless matching between the first and the last loaded snapshot.
ends_content AS (
    SELECT candidate, movement,
           count(*) FILTER (snapshot_id = (SELECT max(snapshot_id) FROM loaded)) AS n_in,
           count(*) FILTER (snapshot_id = (SELECT min(snapshot_id) FROM loaded)) AS n_cur
    FROM staged
    WHERE snapshot_id IN ((SELECT min(snapshot_id) FROM loaded), (SELECT max(snapshot_id) FROM loaded))
    GROUP BY ALL
),
ends_key AS (
    SELECT candidate, sum(least(n_in, n_cur)) AS same,
           sum(greatest(n_in - n_cur, 0)) AS left_in, sum(greatest(n_cur - n_in, 0)) AS left_cur
    FROM ends_content GROUP BY candidate
)
