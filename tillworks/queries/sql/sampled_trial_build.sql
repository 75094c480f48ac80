with o as (select * from raw_orders order by id limit 1000),
i as (select * from raw_items order by id limit 1000),
c as (select * from raw_customers order by id limit 1000),
k as (select * from raw_checkouts order by id limit 1000),
a as (select * from raw_payment_attempts order by id limit 1000),
checked(check_name, if_broken, rows_checked, failures) as (
    select 'item_order', 'warn', count(*),
        count(*) filter (order_id <> '' and order_id not in (select id from o)) from i
    union all
    select 'order_customer', 'warn', count(*),
        count(*) filter (customer <> '' and customer not in (select id from c)) from o
    union all
    select 'checkout_customer', 'warn', count(*),
        count(*) filter (customer_id <> '' and customer_id not in (select id from c)) from k
    union all
    select 'attempt_checkout', 'warn', count(*),
        count(*) filter (checkout_id <> '' and checkout_id not in (select id from k)) from a
    union all
    select 'order_total_adds_up', 'fail', count(*),
        count(*) filter (order_total <> subtotal + tax_paid) from o
)
select check_name, rows_checked, failures, if(failures = 0, 'pass', if_broken) as status
from checked
