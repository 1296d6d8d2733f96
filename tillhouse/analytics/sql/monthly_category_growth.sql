WITH monthly AS (
    SELECT category, year, month, year * 12 + month AS number, sum(revenue) AS revenue FROM category_sales GROUP BY ALL
)
SELECT this.category, this.year, this.month, this.revenue,
    this.revenue / nullif(last_month.revenue, 0) AS month_ratio,
    this.revenue / nullif(last_year.revenue, 0) AS year_ratio,
    this.revenue / nullif(sum(this.revenue) OVER (PARTITION BY this.number), 0) AS month_share
FROM monthly AS this
LEFT JOIN monthly AS last_month
    ON last_month.category IS NOT DISTINCT FROM this.category AND last_month.number = this.number - 1
LEFT JOIN monthly AS last_year
    ON last_year.category IS NOT DISTINCT FROM this.category AND last_year.number = this.number - 12
