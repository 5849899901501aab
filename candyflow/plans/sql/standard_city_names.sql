WITH spelled AS (
  SELECT city, count(*) AS players, trim(lower(nfc_normalize(city)), ' ') AS name
  FROM home_cities WHERE city IS NOT NULL GROUP BY city),
names AS (
  SELECT city, players, first_value(city) OVER (PARTITION BY name ORDER BY players DESC, city) AS standard FROM spelled)
SELECT city, standard, players FROM names
