WITH visits AS (
    SELECT customer_id, date_trunc('month', sale_date)::DATE AS sale_month, sum(total_amount) AS spent
    FROM sale
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
),
followed AS (
    SELECT *, unnest(range(date_diff('month', cohort_month, (SELECT max(sale_date) FROM sale)) + 1)) AS month_no
    FROM (SELECT customer_id, min(sale_month) AS cohort_month FROM visits GROUP BY ALL)
)
SELECT cohort_month, month_no, count(*) AS cohort_size, count(this.spent) AS active_customers,
       count(this.spent) FILTER (month_no > 0 AND earlier.spent IS NULL) AS returned_customers,
       coalesce(sum(this.spent), 0)::BIGINT AS total_sales, count(this.spent) / count(*) AS retention
FROM followed
LEFT JOIN visits this
    ON this.customer_id = followed.customer_id AND this.sale_month = cohort_month + to_months(month_no::INT)
LEFT JOIN visits earlier
    ON earlier.customer_id = followed.customer_id AND earlier.sale_month = cohort_month + to_months(month_no::INT - 1)
GROUP BY cohort_month, month_no
