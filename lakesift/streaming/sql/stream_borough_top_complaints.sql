SELECT * FROM borough_ranks WHERE rank_no <= 5
