select s.season, l.*
from basket_lines l join seasons s
  on cast(l."timestamp" as date) >= s.cutoff and cast(l."timestamp" as date) < s.horizon_end
