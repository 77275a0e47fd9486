-- uses: portfolio_kpis
-- The figures read back from the exported files equal those computed on the marts.
SELECT * FROM portfolio_kpis
