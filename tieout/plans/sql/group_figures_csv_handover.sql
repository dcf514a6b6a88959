-- uses: monthly_group_figures
SELECT * FROM monthly_group_figures
