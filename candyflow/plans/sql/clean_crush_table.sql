WITH spelled AS (
  SELECT city, count(*) AS players, trim(lower(nfc_normalize(city)), ' ') AS name
  FROM home_cities WHERE city IS NOT NULL GROUP BY city),
names AS (
  SELECT city, players, first_value(city) OVER (PARTITION BY name ORDER BY players DESC, city) AS standard FROM spelled),
h AS (SELECT h."user" AS u, n.standard AS city FROM home_cities h LEFT JOIN names n ON h.city = n.city),
f AS (
  SELECT event_id, ts, time_us, "user" AS sent, upper(trim(candy.color, ' ')) AS color, upper(trim(candy.deco, ' ')) AS deco
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id) AS r FROM crush_log) WHERE r = 1),
k AS (SELECT *, CASE WHEN sent IN (SELECT u FROM h) THEN sent ELSE trim(sent, ' ') END AS handle FROM f)
SELECT event_id, CAST(ts AS DATE) AS day, ts, time_us, handle AS "user", h.city, color, deco
FROM k LEFT JOIN h ON k.handle = h.u
WHERE sent IS NOT NULL AND color IN ('RED', 'PURPLE', 'ORANGE', 'YELLOW', 'BLUE', 'GREEN')
  AND deco IN ('PLAIN', 'HSTRIPES', 'VSTRIPES', 'WRAPPED')
