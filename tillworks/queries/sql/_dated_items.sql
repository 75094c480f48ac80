-- The sold units of known orders.
select i.*, o.order_date, o.month, o.store_id
from ${_items} i
join ${_orders} o on o.id = i.order_id
