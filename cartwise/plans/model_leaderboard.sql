with u as (
  select upload_id, model, uploaded_at, line_no, trim(customer) as customer,
         cast(try_strptime(split_part(trim(date), 'T', 1), '%Y-%m-%d') as date) as date,
         case when regexp_full_match(trim(billing), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              then try_cast(trim(billing) as double) end as billing
  from forecast_uploads), t as (select customer, cast(date as date) as day, billing from next_purchases),
files as (select distinct upload_id, model, uploaded_at from u),
latest as (
  select model, upload_id from (
    select *, row_number() over (partition by model order by uploaded_at desc, upload_id desc) as rn from files)
  where rn = 1),
h as (
  select u.upload_id, count(*) filter (where u.date = t.day and abs(t.billing - u.billing) <= 10) as hits
  from u join t on u.customer = t.customer group by u.upload_id),
s as (
  select latest.model, latest.upload_id, coalesce(h.hits, 0) as hits,
         coalesce(h.hits, 0)::double / nullif((select count(*) from t), 0) as score
  from latest left join h on h.upload_id = latest.upload_id)
select model, upload_id, hits, score, cast(row_number() over (order by score desc, model asc) as integer) as position from s
