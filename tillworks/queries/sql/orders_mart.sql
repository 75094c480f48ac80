select id as order_id, store_id as location_id, customer as customer_id, order_date as ordered_at,
    (subtotal * 0.01)::decimal(16, 2) as subtotal, (tax_paid * 0.01)::decimal(16, 2) as tax_paid,
    (order_total * 0.01)::decimal(16, 2) as order_total, items as count_order_items,
    foods as count_food_items, drinks as count_drink_items, foods > 0 as is_food_order,
    drinks > 0 as is_drink_order, (price * 0.01)::decimal(16, 2) as order_items_subtotal,
    (cost * 0.01)::decimal(16, 2) as order_cost, order_number as customer_order_number
from ${_baskets}
