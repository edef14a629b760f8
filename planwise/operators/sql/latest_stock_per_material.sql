-- Most recent stock count per material.
WITH s AS (
    SELECT rtrim(material_no) AS material_id, date, unrestricted_inventory FROM stock_snapshots WHERE material_no IS NOT NULL
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY material_id ORDER BY date DESC, unrestricted_inventory DESC NULLS LAST) AS rn
    FROM s
)
SELECT material_id, date, unrestricted_inventory FROM ranked WHERE rn = 1
