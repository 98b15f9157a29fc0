SELECT list_name, code, COUNT(*) AS times_listed FROM report_lists GROUP BY list_name, code
