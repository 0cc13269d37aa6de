-- uses: build_monthly_panel
SELECT * FROM build_monthly_panel
