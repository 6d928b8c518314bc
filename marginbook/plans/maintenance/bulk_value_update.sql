SELECT id, target_date, user_id, quantity, amount AS old_amount,
    if(amount BETWEEN 1 AND 99999, amount + 100000, amount) AS new_amount,
    if(new_amount BETWEEN 100001 AND 199999, new_amount - 100000, new_amount) AS restored_amount
FROM user_daily_reports
