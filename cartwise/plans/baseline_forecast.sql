with h as (
  select * from basket_lines
  where customer is not null and "timestamp" is not null and cast("timestamp" as date) <= date '2018-11-01'),
b as (
  select customer, "transaction", "timestamp", cast("timestamp" as date) as day,
         coalesce(sum(billing), 0)::double as billing
  from h group by customer, "transaction", "timestamp"),
g as (select *, day - lag(day) over (partition by customer order by "timestamp", "transaction") as gap from b),
f as (
  select customer,
         greatest(coalesce(max(day) + cast(round_even(avg(gap), 0) as integer), date '2018-11-02'), date '2018-11-02') as date,
         avg(billing) as billing
  from g group by customer)
select customer, date, billing from f
