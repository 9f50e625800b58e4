SELECT * FROM standing_ratings
