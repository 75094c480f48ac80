select date_trunc('year', store.opened_at)::date as opened_year, count(*) as stores,
    avg(store.tax_rate) as average_tax_rate
from raw_lookups
where kind = 'store'
group by 1
