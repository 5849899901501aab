-- Records that cannot serve as crush events, with the first matching reason.
WITH t AS (
  SELECT kafka_partition, kafka_offset, msg_value, TRY(decode(msg_value)) AS txt FROM crush_messages),
j AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS o FROM t),
r AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN msg_value IS NULL THEN 'tombstone'
              WHEN o IS NULL THEN 'invalid_json'
              WHEN coalesce(json_type(o, '$.user'), 'NULL') = 'NULL'
                OR coalesce(json_type(o, '$.candy'), 'NULL') = 'NULL' THEN 'missing_field' END AS reason,
         octet_length(msg_value)::INTEGER AS value_bytes
  FROM j)
SELECT * FROM r WHERE reason IS NOT NULL
