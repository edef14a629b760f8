-- Latest plan per combined key and period with source code and placeholder forecast.
WITH cal AS (
    SELECT date, CAST(FiscalYear AS INT) AS fiscal_year, CAST(FiscalPeriod AS INT) AS fiscal_period, YearWeekINT, fiscaldateint
    FROM fiscal_calendar
), per AS (
    SELECT fiscal_year, fiscal_period, MIN(date) AS first_day_of_period, CAST(COUNT(*) // 2 - 1 AS INT) AS period_days_count
    FROM cal GROUP BY fiscal_year, fiscal_period
), pk AS (
    SELECT * FROM (
        SELECT rtrim(material_id) AS material_id, fiscal_year, fiscal_period, units_plan, doc_date, doc_name,
               MAX(doc_date) OVER (PARTITION BY coalesce(pil_material_id, '') || coalesce(rtrim(material_id), ''),
                                   fiscal_year, fiscal_period) AS latest
        FROM production_plan) x
    WHERE doc_date = latest
)
SELECT pk.material_id, pk.fiscal_period, pk.fiscal_year, per.first_day_of_period, pk.units_plan, 100 AS units_forecast,
       left(pk.doc_name, 3) AS source
FROM pk JOIN per ON pk.fiscal_year = per.fiscal_year AND pk.fiscal_period = per.fiscal_period
WHERE pk.material_id IS NOT NULL
