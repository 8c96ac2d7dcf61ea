SELECT vin,
       (SELECT if(count(*) = 1, max(v.vin), NULL) FROM vehicles v
        WHERE upper(regexp_replace(v.vin, '\s', '', 'g')) = upper(regexp_replace(r.vin, '\s', '', 'g'))
       ) AS registered_vin,
       count(*) AS records, max(processed_at) AS last_seen
FROM records r WHERE vin IS NOT NULL AND vin NOT IN (SELECT vin FROM vehicles) GROUP BY vin
