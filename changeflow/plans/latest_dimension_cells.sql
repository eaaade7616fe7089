-- Dimension cells under the start-up rules: the latest write per
-- (sink_table, row_key, qualifier) by binlog position, deletes ignored.
WITH msg AS (
    SELECT DISTINCT topic, kpartition, koffset, value FROM cdc_records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), ch AS (
    SELECT value::JSON AS v, value::JSON ->> '$.op' AS op FROM msg
), pos AS (
    SELECT v, op,
           v ->> '$.source.table' AS tbl,
           CASE WHEN op = 'r' THEN 0 ELSE 1 END AS rnk,
           TRY_CAST(regexp_extract(v ->> '$.source.file', '([0-9]+)$', 1) AS BIGINT) AS file_no,
           TRY_CAST(v ->> '$.source.pos' AS BIGINT) AS pos,
           TRY_CAST(v ->> '$.source.row' AS INTEGER) AS rw,
           v -> '$.after' AS after
    FROM ch WHERE op IN ('r', 'c', 'u')
), routed AS (
    SELECT p.*, r.sink_table, COALESCE(r.sink_family, 'info') AS family,
           p.after ->> ('$."' || r.sink_row_key || '"') AS row_key
    FROM pos p JOIN dim_rules r ON p.tbl = r.source_table
), cells AS (
    SELECT sink_table, row_key, family, k AS qualifier,
           after ->> ('$."' || k || '"') AS val, rnk, file_no, pos, rw
    FROM routed, UNNEST(json_keys(after)) AS t(k)
    WHERE row_key IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sink_table, row_key, qualifier
                                 ORDER BY rnk DESC, file_no DESC, pos DESC, rw DESC) AS rn
    FROM cells
)
SELECT sink_table, row_key, family, qualifier, COALESCE(val, 'null') AS value
FROM ranked WHERE rn = 1
