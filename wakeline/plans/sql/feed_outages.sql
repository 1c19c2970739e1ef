SELECT lag(arrived) OVER (ORDER BY arrived) AS silent_from, arrived AS silent_until,
    silent_until - silent_from AS seconds
FROM (SELECT epoch_us(arrived_at) // 1000000 AS arrived, last_contact FROM flight_events)
WHERE arrived - last_contact <= 30
QUALIFY seconds > 60
