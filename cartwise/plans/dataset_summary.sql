select count(*) as n_rows, 10 as n_cols, count(distinct "transaction") as n_transactions,
       count(distinct customer) as n_customers
from basket_lines
