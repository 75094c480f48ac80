select account_id, customer_id, c.name as customer_name, account_email, account_status,
    account_type, valid_from, valid_to, valid_to is null as is_current
from ${customer_accounts_snapshot} v
join raw_customers c on c.id = v.customer_id
