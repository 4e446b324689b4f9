SELECT strftime(latest, '%d-%b-%Y') AS last_updated,
       strftime([latest + n::INTEGER FOR n IN range(1, 20)
                 IF day(latest + n::INTEGER) IN (1, 15)][1], '%d-%b-%Y') AS next_scheduled
FROM (SELECT max(ingested_at)::DATE AS latest FROM fct_registrations)
