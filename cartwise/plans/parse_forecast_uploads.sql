with u as (
  select upload_id, model, uploaded_at, line_no, trim(customer) as customer,
         cast(try_strptime(split_part(trim(date), 'T', 1), '%Y-%m-%d') as date) as date,
         case when regexp_full_match(trim(billing), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              then try_cast(trim(billing) as double) end as billing
  from forecast_uploads)
select upload_id, model, line_no, customer, date, billing from u
