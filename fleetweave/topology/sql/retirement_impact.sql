SELECT d.server AS retiring_ip, d.client AS dependent_ip, d.hops,
       if(d.hops = 1, d.server, min(rest.client)) AS next_ip
FROM distances d
JOIN links step ON step.client = d.client
LEFT JOIN distances rest
       ON rest.client = step.server AND rest.server = d.server AND rest.hops = d.hops - 1
WHERE d.server IN (SELECT ip FROM host_inventory WHERE lifecycle = 'retiring')
GROUP BY d.server, d.client, d.hops
