SELECT format('(({},{}),({},{}),{})', src, src_name, dst, dst_name, label) AS line
FROM log_triplets
