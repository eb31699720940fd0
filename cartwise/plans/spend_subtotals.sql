select case grouping(chain, shop, seller) when 0 then 'seller' when 1 then 'shop' when 3 then 'chain' else 'total' end as level,
  chain, shop, seller, coalesce(sum(billing), 0) as billing, count(distinct transaction) as n_transactions, count(distinct customer) as n_customers
from (select distinct * exclude (loaded_at) from basket_lines)
group by rollup (chain, shop, seller)
