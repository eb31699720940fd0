with b as (select customer, "transaction", "timestamp", cast("timestamp" as date) as date, coalesce(sum(billing), 0)::double as billing, count(*) as n_lines from basket_lines where customer is not null and "timestamp" is not null group by customer, "transaction", "timestamp"),
fc as (
  select customer, chain from (
    select customer, chain,
           row_number() over (partition by customer order by "timestamp", "transaction", chain) as rn
    from basket_lines
    where customer is not null and chain is not null and "timestamp" is not null)
  where rn = 1),
p as (
  select customer, min(date) as first_date, max(date) as last_date, count(*) as n_baskets,
         count(distinct "transaction") as n_transactions, sum(billing)::double as total_billing
  from b group by customer)
select p.customer, first_date, last_date, n_baskets, n_transactions, total_billing,
       total_billing / n_baskets as avg_billing,
       (last_date - first_date)::double / nullif(n_baskets - 1, 0) as avg_gap,
       cast((select max(last_date) from p) - last_date as integer) as recency,
       fc.chain as first_chain
from p left join fc on fc.customer = p.customer
