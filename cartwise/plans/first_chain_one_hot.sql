with fc as (
  select customer, chain from (
    select customer, chain,
           row_number() over (partition by customer order by "timestamp", "transaction", chain) as rn
    from basket_lines
    where customer is not null and chain is not null and "timestamp" is not null)
  where rn = 1)
select customer,
       cast(chain = 'ch01' as integer) as chain_ch01,
       cast(chain = 'ch02' as integer) as chain_ch02,
       cast(chain = 'ch03' as integer) as chain_ch03,
       cast(chain = 'ch04' as integer) as chain_ch04,
       cast(chain = 'ch05' as integer) as chain_ch05,
       cast(chain = 'ch06' as integer) as chain_ch06,
       cast(chain = 'ch07' as integer) as chain_ch07,
       cast(chain = 'ch08' as integer) as chain_ch08,
       cast(chain = 'ch09' as integer) as chain_ch09
from fc
