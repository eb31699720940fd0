with fc as (
  select customer, chain from (
    select customer, chain,
           row_number() over (partition by customer order by "timestamp", "transaction", chain) as rn
    from basket_lines
    where customer is not null and chain is not null and "timestamp" is not null)
  where rn = 1)
select customer, chain from fc
