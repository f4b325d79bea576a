-- uses: latest_reports
SELECT op_unique_carrier, (reported_at::DATE - fl_date)::INTEGER AS lag_days, count(*) AS flights,
    sum(count(*)) OVER (PARTITION BY op_unique_carrier ORDER BY lag_days)
        / sum(count(*)) OVER (PARTITION BY op_unique_carrier) AS settled_share
FROM latest_reports
GROUP BY 1, 2
