-- Planned against delivered production per material and past period.
WITH cal AS (
    SELECT date, CAST(FiscalYear AS INT) AS fiscal_year, CAST(FiscalPeriod AS INT) AS fiscal_period, YearWeekINT, fiscaldateint
    FROM fiscal_calendar
), per AS (
    SELECT fiscal_year, fiscal_period, MIN(date) AS first_day_of_period, CAST(COUNT(*) // 2 - 1 AS INT) AS period_days_count
    FROM cal GROUP BY fiscal_year, fiscal_period
), days AS (
    SELECT cal.*, per.first_day_of_period, per.period_days_count FROM cal JOIN per USING (fiscal_year, fiscal_period)
), curp AS (
    SELECT d.first_day_of_period AS cur_fd, d.fiscal_year AS cur_fy, d.fiscal_period AS cur_fp FROM days d WHERE d.date = DATE '2025-06-15'
), cpo AS (
    SELECT order_id, rtrim(material_id) AS material_id, bsc_start, act_finish_date, order_quantity, del_quantity FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY doc_date DESC, loaded_at DESC, file_name DESC,
                                     rtrim(material_id) DESC NULLS LAST, bsc_start DESC NULLS LAST, act_finish_date DESC NULLS LAST,
                                     order_quantity DESC NULLS LAST, del_quantity DESC NULLS LAST) AS rn
        FROM production_orders) x
    WHERE rn = 1
), pastp AS (
    SELECT * FROM per WHERE first_day_of_period < (SELECT cur_fd FROM curp)
), plr AS (
    SELECT p.site, p.doc_date, rtrim(p.material_id) AS material_id, p.fiscal_year, p.fiscal_period, p.units_plan, pp.first_day_of_period
    FROM production_plan p JOIN pastp pp ON p.fiscal_year = pp.fiscal_year AND p.fiscal_period = pp.fiscal_period
), lf AS (
    SELECT p.site, pp.fiscal_year, pp.fiscal_period, MAX(p.doc_date) AS doc_date
    FROM (SELECT DISTINCT site, doc_date FROM production_plan) p JOIN pastp pp ON p.doc_date < pp.first_day_of_period
    GROUP BY p.site, pp.fiscal_year, pp.fiscal_period
), planned AS (
    SELECT plr.material_id, plr.fiscal_year, plr.fiscal_period, SUM(plr.units_plan) AS planned
    FROM plr JOIN lf ON plr.site = lf.site AND plr.fiscal_year = lf.fiscal_year AND plr.fiscal_period = lf.fiscal_period AND plr.doc_date = lf.doc_date
    GROUP BY ALL
), made AS (
    SELECT o.material_id, d.fiscal_year, d.fiscal_period, SUM(coalesce(o.del_quantity, 0)) AS produced
    FROM cpo o JOIN days d ON d.date = o.act_finish_date
    WHERE o.act_finish_date >= o.bsc_start AND d.first_day_of_period < (SELECT cur_fd FROM curp)
    GROUP BY ALL
), keys AS (
    SELECT material_id, fiscal_year, fiscal_period FROM planned UNION SELECT material_id, fiscal_year, fiscal_period FROM made
)
SELECT k.material_id, k.fiscal_year, k.fiscal_period, coalesce(p.planned, 0) AS planned, coalesce(q.produced, 0) AS produced,
       CASE WHEN coalesce(p.planned, 0) <> 0 THEN CAST(coalesce(q.produced, 0) AS DOUBLE) / CAST(p.planned AS DOUBLE) END AS adherence
FROM keys k
LEFT JOIN planned p ON p.material_id IS NOT DISTINCT FROM k.material_id AND p.fiscal_year = k.fiscal_year AND p.fiscal_period = k.fiscal_period
LEFT JOIN made q ON q.material_id IS NOT DISTINCT FROM k.material_id AND q.fiscal_year = k.fiscal_year AND q.fiscal_period = k.fiscal_period
