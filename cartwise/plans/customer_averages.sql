with b as (select customer, "transaction", "timestamp", cast("timestamp" as date) as date, coalesce(sum(billing), 0)::double as billing, count(*) as n_lines from basket_lines where customer is not null and "timestamp" is not null group by customer, "transaction", "timestamp"),
g as (select *, date - lag(date) over (partition by customer order by "timestamp", "transaction") as gap from b)
select customer, min(date) as first_date, max(date) as last_date, count(*) as n_baskets,
       avg(billing) as avg_billing, avg(gap)::double as avg_gap
from g group by customer
