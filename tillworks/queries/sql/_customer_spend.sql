-- Each customer with the count, dates and cents of their store orders.
select c.id, c.name, c.acquisition_channel, o.* exclude (customer)
from raw_customers c
left join (
    select customer, count(*) as orders, min(order_date) as first_date,
        max(order_date) as last_date,
        sum(subtotal) as pretax, sum(tax_paid) as tax, sum(order_total) as spend
    from ${_orders}
    group by customer
) o on o.customer = c.id
