"""DataFrame-in, DataFrame-out operators.

    prepare     provider decode, calendar fields, wait, flags, borough join
    cube        the hourly cube, the zone summary, audits and partial merges
    period      reporting period (one row, read as a scalar subquery) and scopes
    operations  daily/weekly/monthly roll-ups, KPIs, demand grid, rankings
    market      provider shares, wait gap, price and trip profile, zone tables
    trend       partial-week rule, rolling mean, straight-line forecast
    demand      weather, holidays, weekday spread, search interest
    quality     load reports, quarantine, duplicates, fare caps, wait quantiles
    quantiles   distributed exact and approximate percentiles
"""
