-- uses: latest_tree_forecasts
SELECT row_number() OVER (ORDER BY forecast DESC, employee_id)::INT AS rank,
    employee_id, month, p44, p70, forecast AS pred_cost
FROM latest_tree_forecasts
QUALIFY rank <= 10
