-- Uses: charger_ranking
SELECT period AS month, * EXCLUDE (grain, period) FROM charger_ranking WHERE grain = 'month'
