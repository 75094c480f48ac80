select id as gift_card_id, current_balance_cents,
    coalesce(sum(amount_cents) filter (transaction_type = 'issue'), 0)::bigint as issued_cents,
    coalesce(sum(-amount_cents) filter (transaction_type = 'redeem'), 0)::bigint as redeemed_cents,
    coalesce(sum(amount_cents) filter (transaction_type = 'refund_credit'), 0)::bigint
        as credited_cents,
    coalesce(sum(-amount_cents) filter (transaction_type = 'expire'), 0)::bigint as expired_cents,
    count(*) filter (transaction_type = 'redeem') as redemption_count,
    current_balance_cents = issued_cents - redeemed_cents + credited_cents - expired_cents
        as is_balanced
from (select id, gift_card.* from raw_records where kind = 'gift_card')
left join (select gift_card_entry.* from raw_records where kind = 'gift_card_entry') e
    on e.gift_card_id = id
group by id, current_balance_cents
