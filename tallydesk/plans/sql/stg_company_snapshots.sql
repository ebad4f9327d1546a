SELECT * FROM raw_company_snapshots
