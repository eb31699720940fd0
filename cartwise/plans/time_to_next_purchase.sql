with days as (
  select distinct customer, cast(timestamp as date) as day from basket_lines
  where customer is not null and timestamp >= timestamp '2016-01-01'
), waits as (
  select day, lead(day) over (partition by customer order by day) as next, (select max(day) from days) as latest from days
), counts as (
  select coalesce(next, latest) - day as days, count(next) as returned, count(*) as waits from waits group by 1
), risks as (
  select days, sum(waits) over (order by days desc) as at_risk, returned from counts
)
select cast(days as int) as days, cast(at_risk as bigint) as at_risk, returned,
  product(1 - returned / at_risk) over (order by days) as still_waiting
from risks where returned > 0
