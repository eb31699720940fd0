with b as (
  select customer, "transaction", "timestamp", cast("timestamp" as date) as date,
         coalesce(sum(billing), 0)::double as billing
  from basket_lines where customer is not null and "timestamp" is not null
  group by customer, "transaction", "timestamp")
select customer, date, billing from (
  select *, row_number() over (partition by customer order by "timestamp", "transaction") as rn
  from b where date > date '2017-11-01')
where rn = 1
