with accounts as (select id, loyalty_account.* from raw_records where kind = 'loyalty_account')
select id as loyalty_account_id, 'enrolment' as reason, null::varchar as checkout_id,
    100::bigint as points, enrolled_at as occurred_at
from accounts
union all
select a.id, 'checkout', c.id, greatest(subtotal // 100, 1), started_at
from accounts a
join ${_checkouts} c on c.customer_id = a.customer_id
where c.status = 'completed' and c.customer_id <> ''
