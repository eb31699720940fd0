with lines as (
  select distinct * exclude (loaded_at) from basket_lines where customer is not null and timestamp is not null
), begun as (
  select *, coalesce(timestamp > lag(timestamp) over (partition by customer order by timestamp) + interval 60 minutes, true) as begins from lines
), numbered as (
  select *, sum(cast(begins as int)) over (partition by customer order by timestamp range unbounded preceding) as trip from begun
)
select customer, min(timestamp) as trip_start, max(timestamp) as trip_end, count(distinct transaction) as n_transactions,
  count(distinct shop) as n_shops, coalesce(sum(billing), 0) as billing
from numbered group by customer, trip
