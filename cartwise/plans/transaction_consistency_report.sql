with c as (
  select "transaction", count(*) as n_rows,
         count(distinct customer) + max(case when customer is null then 1 else 0 end) as n_customer,
         count(distinct chain) + max(case when chain is null then 1 else 0 end) as n_chain,
         count(distinct shop) + max(case when shop is null then 1 else 0 end) as n_shop,
         count(distinct seller) + max(case when seller is null then 1 else 0 end) as n_seller,
         count(distinct "timestamp") + max(case when "timestamp" is null then 1 else 0 end) as n_timestamp
  from basket_lines group by "transaction")
select "transaction", n_rows, n_customer::bigint as n_customer, n_chain::bigint as n_chain, n_shop::bigint as n_shop,
       n_seller::bigint as n_seller, n_timestamp::bigint as n_timestamp
from c where n_customer > 1 or n_chain > 1 or n_shop > 1 or n_seller > 1 or n_timestamp > 1
