WITH judged AS (
    SELECT *, is_active AND (
        SELECT 10 * count(*) FILTER (NOT is_churned AND (escalated_threads > 2 OR open_threads > 5)) > 3 * count(*)
        FROM dim_customer person
        WHERE person.company_id = firm.company_id
    ) AS at_risk
    FROM stg_companies firm
    WHERE company_tier <> 'free'
)
SELECT date_trunc('month', created_at)::DATE AS cohort_month, company_tier, count(*) AS companies,
    count(*) FILTER (at_risk) AS at_risk_companies,
    coalesce(sum(mrr_usd) FILTER (at_risk), 0)::BIGINT AS at_risk_mrr_usd
FROM judged
GROUP BY ALL
