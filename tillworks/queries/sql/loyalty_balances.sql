select id as loyalty_account_id, customer_id, points_balance,
    count(*) filter (transaction_type = 'earn') as earn_count,
    count(*) filter (transaction_type = 'redeem') as redemption_count,
    coalesce(sum(points) filter (transaction_type = 'earn'), 0)::bigint as lifetime_points_earned,
    coalesce(sum(-points) filter (transaction_type = 'redeem'), 0)::bigint
        as lifetime_points_redeemed,
    coalesce(sum(-points) filter (transaction_type = 'expire'), 0)::bigint
        as lifetime_points_expired,
    points_balance = lifetime_points_earned - lifetime_points_redeemed - lifetime_points_expired
        as is_balanced,
    case
        when points_balance >= 5000 then 'platinum'
        when points_balance >= 2000 then 'gold'
        when points_balance >= 500 then 'silver'
        else 'bronze'
    end as tier
from (select id, loyalty_account.* from raw_records where kind = 'loyalty_account')
left join (select loyalty_entry.* from raw_records where kind = 'loyalty_entry') e
    on e.loyalty_account_id = id
group by id, customer_id, points_balance
