select * from basket_lines where "transaction" = (select max("transaction") from basket_lines)
