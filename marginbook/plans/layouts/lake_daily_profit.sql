SELECT *, if(sales_amount > 0, 100 * profit_amount / sales_amount, 0) AS profit_margin
FROM daily
