SELECT date, if(isnan(dcoilwtico), NULL, dcoilwtico) AS dcoilwtico FROM oil_prices
