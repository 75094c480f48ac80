-- Each store order once.
select distinct *, ordered_at::date as order_date, date_trunc('month', ordered_at)::date as month
from raw_orders
