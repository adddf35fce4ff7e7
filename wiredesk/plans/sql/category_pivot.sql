SELECT window_start,
       count(*) FILTER (category = 'abroad') AS abroad,
       count(*) FILTER (category = 'athletics') AS athletics,
       count(*) FILTER (category = 'civic') AS civic,
       count(*) FILTER (category = 'economy') AS economy,
       count(*) FILTER (category = 'gadgets') AS gadgets,
       count(*) FILTER (category = 'research') AS research,
       count(*) FILTER (category = 'wellness') AS wellness
FROM stored WHERE category IS NOT NULL GROUP BY window_start
