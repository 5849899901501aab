-- The ten most active players per non-null home city; ties by handle.
SELECT city, user_rank::INTEGER AS user_rank, "user", n
FROM (SELECT h.city, c."user", count(*) AS n,
             row_number() OVER (PARTITION BY h.city ORDER BY count(*) DESC, c."user") AS user_rank
      FROM crush_log c JOIN home_cities h ON c."user" = h."user"
      WHERE h.city IS NOT NULL
      GROUP BY 1, 2)
WHERE user_rank <= 10
