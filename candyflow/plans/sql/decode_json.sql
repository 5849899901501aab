-- Every broker record decoded: typed fields of one valid JSON object, else all null.
WITH t AS (
  SELECT kafka_partition, kafka_offset, TRY(decode(msg_value)) AS txt FROM crush_messages),
j AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS o
  FROM t)
SELECT kafka_partition, kafka_offset,
       CASE WHEN json_type(o, '$.candy.color') = 'VARCHAR' THEN o->>'$.candy.color' END AS color,
       CASE WHEN json_type(o, '$.candy.deco') = 'VARCHAR' THEN o->>'$.candy.deco' END AS deco,
       CASE WHEN json_type(o, '$.user') = 'VARCHAR' THEN o->>'$.user' END AS "user",
       CASE WHEN json_type(o, '$.time_us') IN ('BIGINT', 'UBIGINT') THEN (o->>'$.time_us')::BIGINT END AS time_us,
       CASE WHEN json_type(o, '$.city') = 'VARCHAR' THEN o->>'$.city' END AS city,
       CASE WHEN json_type(o, '$.ts') = 'VARCHAR' THEN TRY_CAST(o->>'$.ts' AS TIMESTAMPTZ) END AS ts
FROM j
