-- uses: upper_median
SELECT passenger.* REPLACE (
    coalesce(if(isnan(passenger.age), NULL, passenger.age), middle.age) AS age,
    coalesce(if(isnan(passenger.fare), NULL, passenger.fare), middle.fare) AS fare,
    coalesce(passenger.parch, middle.parch) AS parch,
    coalesce(passenger.pclass, middle.pclass) AS pclass,
    coalesce(passenger.sibsp, middle.sibsp) AS sibsp,
    coalesce(passenger.survived, middle.survived) AS survived
)
FROM passengers AS passenger
LEFT JOIN upper_median AS middle ON true
