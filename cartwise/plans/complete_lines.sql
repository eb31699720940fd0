select * from basket_lines
where "transaction" is not null and customer is not null and chain is not null and shop is not null
  and seller is not null and "timestamp" is not null and product is not null and quantity is not null
  and billing is not null and loaded_at is not null
