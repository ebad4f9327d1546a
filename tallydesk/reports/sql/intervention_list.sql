SELECT company_id, company_name, company_tier, total_customers, at_risk_customers, needs_attention_customers,
    pct_customers_needing_attention, sla_breach_count,
    rank() OVER (ORDER BY pct_customers_needing_attention DESC NULLS LAST) AS list_rank
FROM dim_company
