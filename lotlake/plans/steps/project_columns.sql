SELECT age, fare, parch, pclass, sibsp, survived FROM passengers
