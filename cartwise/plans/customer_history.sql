with b as (
  select "transaction", "timestamp", cast("timestamp" as date) as date,
         coalesce(sum(billing), 0)::double as billing, count(*) as n_lines
  from basket_lines where customer = '_zuYe' and "timestamp" is not null
  group by "transaction", "timestamp")
select *, cast(row_number() over (order by "timestamp", "transaction") as integer) as position from b
