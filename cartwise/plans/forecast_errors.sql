with u as (
  select upload_id, model, uploaded_at, line_no, trim(customer) as customer,
         cast(try_strptime(split_part(trim(date), 'T', 1), '%Y-%m-%d') as date) as date,
         case when regexp_full_match(trim(billing), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              then try_cast(trim(billing) as double) end as billing
  from forecast_uploads), t as (select customer, cast(date as date) as day, billing from next_purchases),
p as (select * from u where upload_id = (select min(upload_id) from forecast_uploads))
select coalesce(t.customer, p.customer) as customer, t.day as date_true, p.date as date_pred,
       t.billing as billing_true, p.billing as billing_pred,
       cast(t.day - p.date as integer) as delta_days, t.billing - p.billing as delta_billing
from t full outer join p on t.customer = p.customer
