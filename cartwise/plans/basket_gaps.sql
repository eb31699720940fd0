with b as (select customer, "transaction", "timestamp", cast("timestamp" as date) as date, coalesce(sum(billing), 0)::double as billing, count(*) as n_lines from basket_lines where customer is not null and "timestamp" is not null group by customer, "transaction", "timestamp")
select customer, "transaction", "timestamp", date, billing,
       cast(date - min(date) over (partition by customer) as integer) as date_int,
       cast(date - lag(date) over (partition by customer order by "timestamp", "transaction") as integer) as date_diff
from b
