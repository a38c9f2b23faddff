SELECT row_number() OVER (ORDER BY src, dst)::VARCHAR AS id,
       if(length(label) > 30, left(label, 30) || '...', label) AS label,
       src::VARCHAR AS source, dst::VARCHAR AS target, 'rgb(0,0,0)' AS color
FROM log_triplets
