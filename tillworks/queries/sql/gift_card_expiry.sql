with cards as (
    select id, expires_at, coalesce(sum(amount_cents), 0)::bigint as held,
        count(*) filter (transaction_type = 'expire') > 0 as was_expired,
        expires_at < '2025-06-16' and held > 0 as is_due
    from (select id, gift_card.* from raw_records where kind = 'gift_card')
    left join (select gift_card_entry.* from raw_records where kind = 'gift_card_entry') e
        on e.gift_card_id = id
    group by id, expires_at
)
select id as gift_card_id, held as ledger_cents, if(is_due, -held, null) as expire_entry_cents,
    if(is_due, expires_at, null) as expire_entry_at, if(is_due, 0, held) as balance_cents,
    case when is_due or was_expired then 'expired' when held = 0 then 'redeemed' else 'active' end
        as status
from cards
