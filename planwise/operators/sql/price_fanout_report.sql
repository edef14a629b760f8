-- Material-months with more than one price row.
SELECT rtrim(material) AS material, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
       COUNT(*) AS price_rows, COUNT(DISTINCT asp_logic) AS distinct_asp_logic, MIN(asp_logic) AS min_asp_logic,
       MAX(asp_logic) AS max_asp_logic
FROM unit_prices GROUP BY rtrim(material), year(date), month(date) HAVING COUNT(*) > 1
