-- Share of each channel in a material's yearly actual net sales.
WITH c AS (
    SELECT rtrim(material_id) AS material_id, year, channel, SUM(amount) AS net_sales FROM commercial_actual
    WHERE acount = 'NORMALIZED_NET_SALES' AND material_id IS NOT NULL GROUP BY ALL
)
SELECT material_id, year, channel, net_sales,
       CASE WHEN SUM(net_sales) OVER (PARTITION BY material_id, year) <> 0
            THEN CAST(net_sales AS DOUBLE) / CAST(SUM(net_sales) OVER (PARTITION BY material_id, year) AS DOUBLE) END AS share
FROM c
